SELECT *, place = 1 AND mean_accuracy IS NOT NULL AS is_best FROM grid_points
