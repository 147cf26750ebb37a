"""Jobs that write data: warehouse loads, table updates and publishing.

Every job is safe to rerun after a failure and produces the same result as an uninterrupted run.
"""
