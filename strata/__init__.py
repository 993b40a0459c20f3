"""strata: a Spark warehouse for retail CRM and ERP extracts.

Raw extracts load into typed bronze tables, are cleansed into silver tables and
modelled as a gold star schema of customers, products and sales. Exploration,
analytics, reports and data-quality checks run on top, all as DataFrame jobs.
"""

__version__ = "0.1.0"
