"""mercato: Spark jobs that load retail sales sheets and build sales reports.

Customers (clientes), products (productos) and sales (ventas) arrive as
workbooks or CSV files, are checked against a declared schema, loaded into
tables, and turned into period reports: total billed, best product, best
customer, per-category summaries, formatted report files and an outbox of
ready-to-send messages.  Every job is a DataFrame plan; nothing gathers fact
rows on the driver.
"""

__version__ = "0.1.0"
