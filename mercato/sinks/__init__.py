"""Writers: published tables, report workbooks, CSV reports, JDBC and the outbox."""
