"""Models and optimization built on rental records: pricing, demand, customers and fleet placement."""
