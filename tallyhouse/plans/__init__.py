"""Jobs that clean the exports, audit them, build the warehouse and keep it up to date."""
