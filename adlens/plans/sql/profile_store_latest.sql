-- Each user's most recent stored daily profile.
SELECT user_id, arg_max(day, day) AS day, arg_max(tags, day) AS tags
FROM profile_store
GROUP BY user_id
