"""Jobs over the stored terminal tables: each reads the tables under a root folder
and returns its result as a DataFrame (writers also write their tier)."""
