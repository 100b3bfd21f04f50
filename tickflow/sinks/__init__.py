"""Writers for the warehouse table, the summary table and the topics."""
