-- Email-only contact diff.
SELECT DISTINCT c.sf_contact_account_id AS salesforceaccountid, c.sf_contactid AS contactid,
       c.mkt_email, r.mkt_email__c
FROM contact_matrix c
JOIN company_matrix m ON c.sf_contact_account_id = m.company_id AND m.mkt_relevant IN ('1', '0')
JOIN crm_contact r ON c.sf_contactid = r.id
WHERE coalesce(c.mkt_email, '') <> coalesce(r.mkt_email__c, '')
