-- The states dimension with name renamed to state_name.
SELECT code, name AS state_name FROM us_states
