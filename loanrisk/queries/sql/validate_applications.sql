SELECT request_id, accepted, errors, {{features}} FROM ({{validated_requests}})
