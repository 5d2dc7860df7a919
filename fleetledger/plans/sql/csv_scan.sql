-- Landing and loading the rentals changes nothing.
SELECT * FROM rental_transactions
