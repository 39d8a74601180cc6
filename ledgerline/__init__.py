"""ledgerline: contract-driven commerce ETL and analytics on Spark DataFrames.

Raw shop feeds arrive as all-text tables. ledgerline validates them against
declarative table contracts, quarantines bad rows with every reason they fail,
conforms the accepted rows, builds a gated item-level fact and computes the
reports a commerce data team needs, all as Spark DataFrame plans.
"""

__all__ = ["contracts"]
