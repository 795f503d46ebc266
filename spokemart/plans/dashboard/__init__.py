"""The thirteen dashboard cards, plus precomputed summaries for filters and drill-downs."""
