"""Generic DataFrame → DataFrame operators, parameterised by column names.

Operators never create a session, change its settings or collect rows; the
only values they bring to the Spark driver are single rows of counts (gates)
and per-partition metadata bounded by the number of partitions.
"""
