"""Sources and sinks: schema-validated tables, landed files, readers with quarantine support, and topics."""
