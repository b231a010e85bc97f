SELECT user_name FROM membershipbase WHERE group_name = 'infr-engineers'
