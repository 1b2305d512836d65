"""The two Gold tables: KPIs by customer and by product category."""
