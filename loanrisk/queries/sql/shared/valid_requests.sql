SELECT DISTINCT * FROM ({{validated_requests}}) WHERE accepted
