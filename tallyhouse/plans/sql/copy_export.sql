SELECT * FROM raw_pledges
