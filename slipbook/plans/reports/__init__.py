"""The five weekly reports: two for each control entry and three for the whole portfolio."""
