"""DataFrame-to-DataFrame transformations.

Operators are independent of workspaces. Order-dependent ones eagerly run small Spark jobs to
collect input statistics, and some materialize an intermediate result in scratch space.
"""
