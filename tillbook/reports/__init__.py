"""Daily reports, implemented as transformations of clean sale lines.

Every report accepts ``by``: extra grouping columns, such as sheet or cashier. Each group is
reported independently, and these columns come first in both the output schema and the sort order.
"""
