"""Reusable DataFrame operators: version merges, paging, interval joins, ordered folds."""
