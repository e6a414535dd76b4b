"""Column expressions: the layout rules of log directories and time-zone-correct partitions."""
