"""clearwell: cash application analytics on Spark.

Matching payments to the invoices they settle, monitoring how well that
matching works, capturing remittance line items from OCR pages, and
monitoring cheque clearance -- all as DataFrame jobs that run over every
account at once.
"""

__version__ = "0.1.0"
