"""DataFrame transformations for any keyed table.

Some trigger a short Spark job while building their plan, to check a size, sample for hot keys, or materialize a result
shared by several branches.
"""
