-- Active (NULL end date) members per plan with the earliest start date.
SELECT member_id, plan_id, min(plan_type) AS plan_type, min(enrollment_start) AS enrollment_start
FROM members WHERE enrollment_end IS NULL GROUP BY member_id, plan_id
