"""Jobs over a tables folder: listing, replication policies, replica upkeep, text, lookups, landing."""
