SELECT * FROM filled_listings
