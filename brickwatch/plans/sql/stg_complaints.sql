-- Complaints with their builder key.
SELECT complaint_id, builder_name,
       lower(trim(builder_name, ' ')) AS builder_key,
       * EXCLUDE (complaint_id, builder_name)
FROM builder_complaints
