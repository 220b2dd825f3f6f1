"""Domain-agnostic DataFrame operators: joins, histories, rules, runs, matching and grouping."""
