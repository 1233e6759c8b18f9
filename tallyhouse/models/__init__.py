"""Models trained and applied with Spark: execution prices, loan approvals, audit risk, segments and fraud."""

SEED = 42
