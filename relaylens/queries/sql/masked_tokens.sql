SELECT request_id,
       if(length(token) > 8, repeat('*', length(token) - 4) || right(token, 4),
          repeat('*', length(token))) AS masked_token
FROM session_requests
