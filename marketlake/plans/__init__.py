"""The warehouse plans: user behaviour, commerce, type-2 history, gifts and log ingestion."""
