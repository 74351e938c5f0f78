"""Sources and sinks: tables, landed responses, workbooks, the books, the outbox and exports."""
