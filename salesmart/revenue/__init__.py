"""Revenue reports, reconciliation with finance, and root cause analysis of discrepancies.

Three revenue measures are used, and they are not expected to match:

* revenue at list price: quantity times the master price, for lines that have one;
* billed revenue: quantity times the billed price for all line types, for lines that match a store
  and a category in the master tables;
* net revenue: sales and returns as billed, less discounts, for all lines.
"""
