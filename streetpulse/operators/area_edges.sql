-- The edges of each usable area, the closing one included.
SELECT area_id, area_name, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
FROM map_areas
WHERE len(outline) >= 3 AND len([v FOR v IN outline IF v.lon IS NULL OR v.lat IS NULL]) = 0
