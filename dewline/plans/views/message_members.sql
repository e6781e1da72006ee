-- The top-level members of each message's object. Of a repeated name the last counts.
SELECT partition_id, msg_offset, member.key AS field_name, member.value ->> '$' AS text,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN member.type = 'DOUBLE'
                THEN if(regexp_full_match(member.value::VARCHAR, '-?[0-9]+'), 'integer', 'decimal')
            WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type) END AS json_type
FROM {{message_objects}}, json_each(object) AS member
QUALIFY row_number() OVER (
    PARTITION BY partition_id, msg_offset, member.key ORDER BY member.id DESC) = 1
