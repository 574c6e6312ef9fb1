-- The least-squares line of rent on area for each locality and, with a null locality, over all rentals.
SELECT locality, regr_slope(price, square_feet) AS slope, regr_intercept(price, square_feet) AS intercept
FROM offers
WHERE property_purpose = 'rent' AND unit_price IS NOT NULL
GROUP BY ROLLUP (locality)
HAVING count(DISTINCT square_feet) >= 3
