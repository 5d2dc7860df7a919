-- Days with at least three times the median pickups of the eight same weekdays before.
WITH days AS (
    SELECT pickup_location, rental_start_time::DATE AS day, count(*) AS pickups, sum(total_amount) AS revenue
    FROM rental_transactions WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT this.pickup_location, this.day, median(coalesce(earlier.pickups, 0)) AS usual_pickups
    FROM (SELECT *, unnest(range(7, 57, 7))::INTEGER AS back FROM days) AS this
    LEFT JOIN days AS earlier ON earlier.pickup_location = this.pickup_location AND earlier.day = this.day - back
    GROUP BY ALL
)
SELECT pickup_location, strftime(day, '%Y-%m-%d') AS rental_date, pickups, usual_pickups, revenue
FROM days JOIN usual USING (pickup_location, day)
QUALIFY day >= min(day) OVER (PARTITION BY pickup_location) + 56 AND pickups >= greatest(3, 3 * usual_pickups)
