"""dimforge: trustworthy dimension tables from messy record feeds, on Spark.

The package cleans and validates visit feeds, quarantines bad rows, derives
deterministic keys, maintains a current-state table and a Type 2 history by
merge or rebuild, answers point-in-time questions and runs declarative
data-quality checks. Every operator is a DataFrame function built from Spark's
own expressions.
"""

__version__ = "0.1.0"
