SELECT run_id, run_name, logical_date, n_estimators, max_depth, learning_rate,
       mean_accuracy AS cv_accuracy,
       coalesce(array_to_string(features, ', '), '') AS feature_list,
       coalesce(list_count(features), 0)::INT AS num_features
FROM training_runs
LEFT JOIN (FROM grid_points WHERE place = 1 AND n_folds = 5) USING (run_id)
WHERE status = 'FINISHED'
