-- The distinct whole rows of the surface feed.
SELECT DISTINCT * FROM surface_passes
