"""Column expressions: strict date parsing, weekdays, calendar spines, full-frame window sums."""
