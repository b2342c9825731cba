"""Business reports on the warehouse's raw tables.

Every report uses the current version of each row. A *sale* is a current order that is not
cancelled, and *revenue* is the exact sum of order totals, each rounded to two decimal places.
"""
