"""Master data for products, selling prices and supplier costs, and the lookups that match feed rows to it."""
