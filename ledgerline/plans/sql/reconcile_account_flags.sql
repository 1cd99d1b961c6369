-- Relevance flags that disagree, NULL read as '0' on both sides.
SELECT * FROM (
  SELECT a.id, a.mkt_relevant__c, m.mkt_relevant,
         CASE WHEN coalesce(m.mkt_relevant, '0') = '0' AND coalesce(a.mkt_relevant__c, '0') = '1' THEN 'deactivate'
              WHEN coalesce(m.mkt_relevant, '0') = '1' AND coalesce(a.mkt_relevant__c, '0') = '0' THEN 'activate'
         END AS action
  FROM crm_account a JOIN company_matrix m ON a.id = m.company_id
) WHERE action IS NOT NULL
