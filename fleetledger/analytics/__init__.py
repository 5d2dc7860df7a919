"""Reports on revenue, demand, fleet utilization, routes and customers.

Rentals are pre-aggregated before any window function or join. Each window partition then holds one row per day, month
or location, so its size does not grow with rental volume. Reports that need to order individual rentals use
:mod:`fleetledger.operators.timelines`.
"""
