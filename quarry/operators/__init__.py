"""DataFrame operators: relational filters and sorts, word counts, record parsing,
feature statistics and clustering."""
