"""Jobs that write and maintain tables: ingestion, history loads, repairs and merges."""
