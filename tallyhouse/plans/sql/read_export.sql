SELECT * FROM main_goals
