SELECT user_id, has_credit_card, premium_plan FROM {{clean_goals}}
