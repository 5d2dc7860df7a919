"""DataFrame transformations that compute KPIs per pickup location, day, user and vehicle type.

Rows are not filtered or deduplicated: a record received twice counts twice. A transaction is a row with a non-null
``rental_id``. Sum, average, min and max ignore nulls and return null if there are no non-null values.
"""
