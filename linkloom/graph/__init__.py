"""Link graph algorithms implemented as joins and aggregations."""
