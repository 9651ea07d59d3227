-- Events that have both ids.
-- uses: flat
SELECT * FROM flat WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
