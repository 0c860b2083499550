"""switchboard: contact-centre reporting for a network of advice offices, on PySpark.

The library turns phone, email-task and web-chat data into daily per-office tables,
service-level extracts and data-quality reports.  Every job is a lazy DataFrame plan:
``sources`` reads and writes tables and files, ``functions`` holds Column expressions,
``operators`` holds reusable DataFrame -> DataFrame building blocks, ``plans`` composes
them into the published jobs, and ``streaming`` holds the continuously running ones.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
