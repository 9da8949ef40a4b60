"""DuckDB SQL reference queries for ``plans.accounts``."""

from sparksieve.plans.shared_sql import COMPONENT_LABELS

_COMPLETE_LOGINS_CTE = "complete AS (FROM logins WHERE ip IS NOT NULL AND person_id IS NOT NULL AND login_time IS NOT NULL)"
_IP_ACCOUNTS_CTE = "uses AS (SELECT DISTINCT ip, person_id FROM logins WHERE ip IS NOT NULL AND person_id IS NOT NULL)"
_PRIVATE_IP_ACCOUNTS_CTE = f"{_IP_ACCOUNTS_CTE}, private_uses AS (FROM uses QUALIFY count(*) OVER (PARTITION BY ip) <= 20)"

PERSONS_WITH_STREET_NUMBER = "SELECT * FROM persons WHERE street_number IS NOT NULL"

GENDER_COUNTS = f"SELECT gender, count(*) AS person_count FROM ({PERSONS_WITH_STREET_NUMBER}) GROUP BY ALL"

CITY_GENDER_COUNTS = f"SELECT city, gender, count(*) AS person_count FROM ({PERSONS_WITH_STREET_NUMBER}) GROUP BY ALL"

SORTED_NAME_DIRECTORY = f"""
SELECT rank() OVER (ORDER BY last_name NULLS FIRST, first_name NULLS FIRST) AS sort_rank, last_name, first_name, gender
FROM ({PERSONS_WITH_STREET_NUMBER})
ORDER BY sort_rank
"""

LOGIN_USER_JOIN = "SELECT ip, user_name FROM logins JOIN persons ON id = person_id"

DISTINCT_IP_PERSONS = "SELECT DISTINCT ip, person_id FROM logins"

SHARED_IPS = f"SELECT ip, count(*) AS account_count FROM ({DISTINCT_IP_PERSONS}) GROUP BY ip HAVING count(*) > 1"

SHARED_IP_ACCOUNTS = (
    f"{LOGIN_USER_JOIN} WHERE ip IN (SELECT ip FROM ({SHARED_IPS})) ORDER BY ip"
)

DUPLICATE_PERSON_FINGERPRINTS = """
WITH prints AS (
    SELECT DISTINCT id, sha256(array_to_string(
        [coalesce(strlen(part) || ':' || part, '-')
            FOR part IN [first_name, last_name, city, street, street_number::TEXT]],
        ''
    )) AS fingerprint
    FROM persons
)
SELECT *, count(*) OVER same AS account_count, min(id) OVER same AS first_id
FROM prints
WINDOW same AS (PARTITION BY fingerprint)
"""

ACCOUNT_EXPOSURE = """
WITH shared AS (SELECT ip FROM logins GROUP BY ip HAVING count(DISTINCT person_id) > 1),
activity AS (
    SELECT person_id, count(*) AS logins, count(DISTINCT logins.ip) AS ips, count(DISTINCT shared.ip) AS shared_ips,
        max(login_time) AS last_login
    FROM logins LEFT JOIN shared ON shared.ip = logins.ip
    WHERE person_id IS NOT NULL
    GROUP BY person_id
)
SELECT coalesce(id, person_id) AS person_id, id IS NOT NULL AS has_person, user_name,
    coalesce(logins, 0) AS login_count, coalesce(ips, 0) AS ip_count, coalesce(shared_ips, 0) AS shared_ip_count,
    last_login
FROM (SELECT DISTINCT id, user_name FROM persons) FULL JOIN activity ON id = person_id
"""

ACCOUNT_PAIRS = f"""
WITH {_PRIVATE_IP_ACCOUNTS_CTE}
SELECT a.person_id AS low_id, b.person_id AS high_id, count(*) AS common_ips, min(a.ip) AS example_ip
FROM private_uses a JOIN private_uses b ON a.ip = b.ip AND a.person_id < b.person_id
GROUP BY ALL
"""

ACCOUNT_SWITCHES = f"""
WITH {_COMPLETE_LOGINS_CTE}
SELECT ip, login_time, person_id, lag(person_id) OVER turns AS previous_id, lag(login_time) OVER turns AS previous_time
FROM (SELECT DISTINCT * FROM complete)
WINDOW turns AS (PARTITION BY ip ORDER BY login_time, person_id)
QUALIFY previous_id <> person_id AND epoch_us(login_time) - epoch_us(previous_time) <= 300000000
"""

SIGNUP_IP_REUSE = """
WITH accounts AS (SELECT DISTINCT id, first_ip FROM persons WHERE first_ip IS NOT NULL)
SELECT id, first_ip,
    count(*) OVER (PARTITION BY first_ip) - 1 AS other_signups,
    coalesce(users, 0) - (own IS NOT NULL)::INT AS other_users,
    coalesce(own, 0) AS own_logins
FROM accounts
LEFT JOIN (SELECT ip AS first_ip, count(DISTINCT person_id) AS users FROM logins GROUP BY ALL) USING (first_ip)
LEFT JOIN (SELECT ip AS first_ip, person_id AS id, count(*) AS own FROM logins GROUP BY ALL) USING (first_ip, id)
"""

SHARED_IPS_ROLLING_WEEK = f"""
WITH {_COMPLETE_LOGINS_CTE},
visits AS (SELECT DISTINCT ip, person_id, make_timestamp(epoch_us(login_time))::DATE AS visit_day FROM complete)
SELECT ip, login_day, count(*) FILTER (visit_day = login_day) AS day_accounts,
    count(DISTINCT person_id) AS week_accounts
FROM (SELECT DISTINCT ip, visit_day AS login_day FROM visits) JOIN visits USING (ip)
WHERE visit_day BETWEEN login_day - 6 AND login_day
GROUP BY ip, login_day
HAVING week_accounts > 1
"""

ACCOUNT_RINGS = f"""
WITH RECURSIVE {_PRIVATE_IP_ACCOUNTS_CTE},
edges AS (
    SELECT a.person_id AS src, b.person_id AS dst
    FROM private_uses a JOIN private_uses b ON a.ip = b.ip AND a.person_id < b.person_id
),
{COMPONENT_LABELS}
SELECT id AS person_id, component AS ring_id, count(*) OVER (PARTITION BY component) AS ring_size, user_name
FROM labels LEFT JOIN (SELECT DISTINCT id, user_name FROM persons) USING (id)
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE accounts AS (
    SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail
    FROM persons
),
edges AS (
    SELECT id AS src, id AS dst FROM accounts
    UNION SELECT a.id, b.id FROM accounts a JOIN accounts b USING (mail) WHERE mail <> ''
    UNION SELECT a.id, b.id FROM accounts a JOIN accounts b USING (first_name, last_name, city, street, street_number)
),
{COMPONENT_LABELS}
SELECT id, component AS owner_id, count(*) OVER (PARTITION BY component) AS account_count FROM labels
"""

APPROX_SIMILAR_ACCOUNTS = f"""
WITH {_IP_ACCOUNTS_CTE},
sets AS (SELECT *, count(*) OVER (PARTITION BY person_id) AS size FROM uses QUALIFY size >= 3)
SELECT a.person_id AS low_id, b.person_id AS high_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.ip = b.ip AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id, a.size, b.size
HAVING similarity >= 0.6
"""

STREAM_SHARED_IP_ALERTS = f"""
WITH {_COMPLETE_LOGINS_CTE},
first_uses AS (SELECT ip, person_id, min(login_time) AS first_use FROM complete GROUP BY ALL)
SELECT ip, lag(person_id) OVER arrival AS first_id, person_id AS second_id, first_use AS shared_since,
    count(*) OVER (PARTITION BY ip) AS account_count
FROM first_uses
WINDOW arrival AS (PARTITION BY ip ORDER BY first_use, person_id)
QUALIFY row_number() OVER arrival = 2
"""

STREAM_NEW_IP_LOGINS = """
SELECT person_id, ip, user_name, count(*) AS login_count, min(login_time) AS first_seen
FROM logins JOIN (SELECT DISTINCT * FROM persons) ON id = person_id
WHERE ip IS NOT NULL AND ip IS DISTINCT FROM first_ip
GROUP BY ALL
"""

STREAM_IP_SESSIONS = f"""
WITH {_COMPLETE_LOGINS_CTE},
pauses AS (
    SELECT *, epoch_us(login_time) - lag(epoch_us(login_time)) OVER (PARTITION BY ip ORDER BY login_time) AS pause
    FROM complete
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY ip ORDER BY login_time) AS session_no FROM pauses
)
SELECT ip, min(login_time) AS session_start, max(login_time) AS session_end, count(*) AS login_count,
    count(DISTINCT person_id) AS account_count
FROM numbered
GROUP BY ip, session_no
HAVING account_count > 1
"""
