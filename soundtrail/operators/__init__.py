"""DataFrame -> DataFrame operators: parsing, geo join, merge, activity,
tagging, play counts, audits and the key-value layout."""
