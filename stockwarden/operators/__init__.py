"""General-purpose DataFrame operators that stay exact and parallel under severe key skew."""
