SELECT * FROM {{snake_case_activities}} LEFT JOIN {{grouped_activities}} USING (activity_type)
