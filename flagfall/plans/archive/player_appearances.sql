SELECT site, year, side AS Color, rating AS Elo, rating_level AS RatingLevel, speed AS TimeCategory
FROM appearance
