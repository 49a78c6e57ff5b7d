"""DataFrame operators that work on any column names and stay parallel under key skew."""
