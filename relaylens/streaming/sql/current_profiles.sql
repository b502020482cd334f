WITH newest AS (
    SELECT home_id, file_id FROM profile_files
    QUALIFY row_number() OVER (PARTITION BY home_id ORDER BY saved_at DESC, file_id DESC) = 1
)
SELECT home_id, profile, file_id, token, account_id
FROM newest JOIN (${file_profiles}) USING (file_id)
