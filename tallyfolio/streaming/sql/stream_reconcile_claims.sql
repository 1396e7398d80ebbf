-- The stream adds the rows of one batch run. The ids agree too as long as the claims arrive in id order.
SELECT * FROM ${reconcile_claims}
