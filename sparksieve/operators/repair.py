"""Repair of quarantined JSON and XML records so that they can be reloaded.

Each rule fixes one kind of syntax error and leaves other text unchanged. No rule fabricates data:
if a record was truncated inside a value, that value is dropped rather than partially loaded, as the
rule's name indicates. The repaired text must then pass the same parser as any other record.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.columns import with_columns_evaluated_once
from sparksieve.functions.xml_text import parse_xml
from sparksieve.sources.json_reader import read_json_column
from sparksieve.sources.quarantine import ReadResult

RepairRule = Callable[[Column], Column]

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a complete string or one non-quote character, so the rest of a pattern starts outside any string.
_TOKEN_PATTERN = rf'(?:{_STRING_PATTERN}|[^"])'
_CDATA_PATTERN = r"<!\[CDATA\[.*?\]\]>"


def _regex_rule(pattern: str, replacement: str) -> RepairRule:
    return lambda text: F.regexp_replace(text, f"(?s){pattern}", replacement)


def _regex_rule_outside_strings(pattern: str, replacement: str) -> RepairRule:
    return _regex_rule(
        rf"\G((?:(?!{pattern}){_TOKEN_PATTERN})*+){pattern}", f"$1{replacement}"
    )


def _drop_truncated_member(text: Column) -> Column:
    """Trim back to the last comma or opening bracket, unless the text ends in a value known to be complete."""
    prefix_pattern = rf'(?s)\A(?:(?:{_STRING_PATTERN}|[^",\[{{])*+[,\[{{])*+'
    complete_value_pattern = rf"{prefix_pattern}(?:{_TOKEN_PATTERN}*+(?<=[\]}}])|\s*+{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|true|false|null))\z"
    trimmed = F.rtrim(text)
    return F.when(trimmed.rlike(complete_value_pattern), text).otherwise(
        F.regexp_replace(F.regexp_extract(trimmed, prefix_pattern, 0), r",\z", "")
    )


def _close_brackets(text: Column) -> Column:
    def update_stack(stack: Column, bracket: Column) -> Column:
        pushed = F.concat(F.translate(bracket, "{[", "}]"), stack)
        return F.when(bracket.isin("{", "["), pushed).otherwise(
            F.substr(stack, F.lit(2))
        )

    brackets = F.regexp_replace(text, rf"(?s){_STRING_PATTERN}|[^\[\]{{}}]", "")
    return F.concat(text, F.aggregate(F.split(brackets, ""), F.lit(""), update_stack))


# JSON repair rules in the order they are applied. The comment above each shows an input that it fixes.
JSON_RULES: Mapping[str, RepairRule] = {
    # {"id: 1}
    "close_name_quote": _regex_rule(r'\A(\s*+\{\s*+"\w++)(?=:)', '$1"'),
    # {"path": "c:\dir"}
    "escape_backslash": _regex_rule(
        r'\G((?:[^\\]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+)\\(?=.*")', r"$1\\\\"
    ),
    # {"id": 1 "name": "a"}
    "insert_comma": _regex_rule_outside_strings(
        rf'(?<=[\w"\]}}])(\s*+{_STRING_PATTERN}\s*+:)', ",$3"
    ),
    # {"id": 1,}
    "drop_trailing_comma": _regex_rule_outside_strings(r",(?=\s*+[\]}])", ""),
    # {"id": 1, "name": "cut o
    "drop_cut_value": _drop_truncated_member,
    # {"tags": ["a"]
    "close_brackets": _close_brackets,
}


def _escape_attribute_quotes(text: Column) -> Column:
    """Escape the quotes in the start tag that neither follow an ``=`` nor end a value."""
    start_tag = F.regexp_extract(text, r"\A[^>]*+>", 0)
    escaped_tag = start_tag
    for quote, entity in (('"', "&quot;"), ("'", "&apos;")):
        inner_quote_pattern = rf"(?<!=\s?){quote}(?!\s*+/?>|\s++[\w:.-]++\s*+=)"
        escaped_tag = F.when(
            start_tag.contains(f"={quote}"),
            F.regexp_replace(escaped_tag, inner_quote_pattern, entity),
        ).otherwise(escaped_tag)
    return F.concat(escaped_tag, F.substr(text, F.length(start_tag) + 1))


def xml_rules(row_tag: str) -> Mapping[str, RepairRule]:
    """Return the repair rules for a ``row_tag`` element, in the order they are applied."""

    def close_element(text: Column) -> Column:
        complete_prefix = F.regexp_extract(text, r"(?s)\A(?:.*</[\w:.-]++>|[^>]*+>)", 0)
        is_truncated = ~text.endswith(f"</{row_tag}>") & (complete_prefix != "")
        return F.when(
            is_truncated, F.concat(complete_prefix, F.lit(f"</{row_tag}>"))
        ).otherwise(text)

    entity_pattern = r"&(?:amp|lt|gt|quot|apos|#\d++|#x\p{XDigit}++);"
    return {
        # <row size="5" disk">
        "escape_attribute_quote": _escape_attribute_quotes,
        # <title>salt & pepper</title>
        "escape_ampersand": _regex_rule(
            rf"\G((?:{_CDATA_PATTERN}|{entity_pattern}|[^&])*+)&", "$1&amp;"
        ),
        # <title>a</titel>
        "match_end_tag": _regex_rule(
            rf"(<([\w:.-]++)(?:\s[^<>]*+)?(?<!/)>(?:[^<]++|{_CDATA_PATTERN})*+)</(?!\2\s*+>|\Q{row_tag}\E>)[\w:.-]++>",
            "$1</$2>",
        ),
        # <row><title>a</title><price>1
        "drop_cut_value": close_element,
    }


def _apply_repair_rules(
    errors: DataFrame, rules: Mapping[str, RepairRule]
) -> DataFrame:
    """Apply ``rules`` to each ``value``, adding ``repaired_text`` and listing the rules that changed it in ``repairs``."""
    repaired = errors.withColumns(
        {"repaired_text": F.col("value"), "repairs": F.array().cast("array<string>")}
    )
    for name, rule in rules.items():
        changed = F.col("_next") != F.col("repaired_text")
        repairs = F.when(changed, F.array_append("repairs", name)).otherwise(
            F.col("repairs")
        )
        repaired = with_columns_evaluated_once(
            repaired, _next=rule(F.col("repaired_text"))
        )
        repaired = repaired.withColumns(
            {"repairs": repairs, "repaired_text": F.col("_next")}
        ).drop("_next")
    return repaired.withColumn("_text", F.col("repaired_text"))


def _reject_empty_repairs(result: ReadResult) -> ReadResult:
    """Mark repaired records with no non-null fields as invalid, and restore the original text of failed records."""
    has_content = F.coalesce(F.to_json("_record") != "{}", F.lit(False))
    return ReadResult.of(
        result.judged.withColumns({"_valid": has_content, "_text": F.col("value")})
    )


def repair_json(errors: DataFrame, schema: StructType) -> ReadResult:
    """Repair and reparse the ``value`` of quarantined JSON lines. Records that still fail remain errors."""
    return _reject_empty_repairs(
        read_json_column(_apply_repair_rules(errors, JSON_RULES), "_text", schema)
    )


def repair_xml(errors: DataFrame, schema: StructType, row_tag: str) -> ReadResult:
    """Repair and reparse the ``value`` of quarantined XML elements. Records that still fail remain errors."""
    return _reject_empty_repairs(
        ReadResult.of(
            parse_xml(
                _apply_repair_rules(errors, xml_rules(row_tag)),
                "_text",
                row_tag,
                schema,
            )
        )
    )
