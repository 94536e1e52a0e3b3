-- The whole surface feed.
SELECT * FROM surface_passes
