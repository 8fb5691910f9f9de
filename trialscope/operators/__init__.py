"""General relational, statistical, text and graph operators over DataFrames."""
