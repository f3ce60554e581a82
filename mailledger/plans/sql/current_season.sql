-- The NORTE_CENTRO season with the latest start (ties: greatest name).
SELECT temporada AS season, start_date
FROM fishing_seasons
WHERE zona = 'NORTE_CENTRO'
ORDER BY start_date DESC, temporada DESC
LIMIT 1
